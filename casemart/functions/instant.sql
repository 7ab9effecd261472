-- The UTC instant of a time text, or null if it is unreadable.
CASE
    WHEN regexp_full_match($value, '[0-9]{13}') THEN make_timestamp(try_cast($value AS BIGINT) * 1000)
    WHEN $value NOT LIKE '0000%' AND regexp_full_match(
        $value,
        '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?'
        || '(Z|[+-]((0[0-9]|1[0-7]):[0-5][0-9]|18:00))?)?')
    THEN try_cast(regexp_replace($value, '(Z|[+-][0-9]{2}:[0-9]{2})$', '') AS TIMESTAMP) - to_minutes(
        CASE WHEN regexp_matches($value, '[+-][0-9]{2}:[0-9]{2}$')
            THEN (try_cast($value[-5:-4] AS INT) * 60 + try_cast($value[-2:] AS INT)) * if($value[-6] = '-', -1, 1)
            ELSE 0
        END)
END
