-- Every distinct change-document row once.
SELECT DISTINCT * FROM cdpos
