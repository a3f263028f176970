-- The labels that the numeric graph is read under.
SELECT visibility FROM grants WHERE reader = '(loader)'
