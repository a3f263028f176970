-- The labels that root sees.
SELECT visibility FROM grants WHERE reader = 'root' UNION SELECT ''
