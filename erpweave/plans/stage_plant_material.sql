-- Plant materials without a deletion flag.
SELECT SOURCE_SYSTEM_ERP, MATNR, WERKS, PLIFZ, DZEIT, DISLS FROM marc WHERE LVORM IS NULL
