-- Order items as delivered.
SELECT AUFNR, POSNR, DWERK, MATNR, KDAUF, LTRMI FROM afpo
