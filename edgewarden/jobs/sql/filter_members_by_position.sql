SELECT id, name, count(*) OVER () AS n_matches FROM listed_members WHERE pos = 'postdoc'
