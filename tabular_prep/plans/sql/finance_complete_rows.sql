-- Finance rows without NULL anywhere and without NaN in TCURONON.
SELECT * FROM finance_districts WHERE "PRIMARY_KEY" IS NOT NULL AND "LEAID" IS NOT NULL AND "STATE" IS NOT NULL AND "DISTRICT" IS NOT NULL AND "YEAR" IS NOT NULL AND "ENROLL" IS NOT NULL AND "TOTALREV" IS NOT NULL AND "TFEDREV" IS NOT NULL AND "TSTREV" IS NOT NULL AND "TLOCREV" IS NOT NULL AND "TOTALEXP" IS NOT NULL AND "TCURINST" IS NOT NULL AND "TCURSSVC" IS NOT NULL AND "TCURONON" IS NOT NULL AND "TCAPOUT" IS NOT NULL AND "SOURCE_FILE" IS NOT NULL AND "LOADED_AT" IS NOT NULL AND NOT isnan(TCURONON)
