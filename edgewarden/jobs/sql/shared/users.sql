-- Each listed user's tokens.
SELECT user_name,
       list_distinct([t FOR t IN string_split(coalesce(auths, ''), ',') IF t != '']) AS tokens
FROM user_auths
