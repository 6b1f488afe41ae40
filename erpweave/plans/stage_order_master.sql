-- Order master fields as delivered.
SELECT AUFNR, OBJNR, ERDAT, ERNAM, AUART, ZZGLTRP_ORIG, ZZPRO_TEXT FROM aufk
