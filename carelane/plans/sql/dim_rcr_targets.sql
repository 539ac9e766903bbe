SELECT *
FROM (VALUES ('CAT1', 17, NULL), ('CAT2', 31, NULL), ('CAT3', 14, NULL), ('CAT3+', 5, NULL), ('CAT4', 2, 48))
    AS targets (rcr_category, target_days, target_hours)
