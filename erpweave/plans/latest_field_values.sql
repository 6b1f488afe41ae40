-- The latest change of every changed field of every order.
SELECT OBJNR, TABNAME, TABKEY, FNAME, CHANGENR, CHNGIND, VALUE_NEW, CHANGED_AT FROM (
  SELECT *, row_number() OVER (PARTITION BY OBJNR, TABNAME, TABKEY, FNAME
    ORDER BY CHANGED_AT DESC, CHANGENR DESC, CHNGIND DESC NULLS LAST, VALUE_NEW DESC NULLS LAST) AS rn
  FROM cdpos) WHERE rn = 1
