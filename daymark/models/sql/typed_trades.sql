WITH stripped AS (
    SELECT
        trim(COLUMNS('^[a-z]'), ' '),
        _source_file, _source_row_number, _load_run_id, _loaded_at,
        '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?' AS number_form
    FROM raw_trades
),
with_time_parts AS (
    SELECT *, regexp_extract(
        booked_at,
        '^(\d{4}-\d\d-\d\d[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)'
        || '(?:Z|([+-])([01]\d|2[0-3]):([0-5]\d))?$',
        ['clock', 'sign', 'hours', 'minutes']
    ) AS booked
    FROM stripped
)
SELECT
    trade_id,
    CASE WHEN regexp_full_match(version, number_form)
        THEN try_cast(try_cast(version AS DECIMAL(19, 0)) AS BIGINT) END AS version,
    upper(status) AS status,
    book,
    trader,
    upper(instrument) AS instrument,
    upper(side) AS side,
    CASE WHEN regexp_full_match(quantity, number_form)
        THEN try_cast(quantity AS DECIMAL(18, 0)) END AS quantity,
    CASE WHEN regexp_full_match(price, number_form)
        THEN try_cast(price AS DECIMAL(18, 6)) END AS price,
    upper(currency) AS currency,
    CASE WHEN regexp_full_match(trade_date, '\d{4}-\d\d-\d\d') AND trade_date >= '0001'
        THEN try_cast(trade_date AS DATE) END AS trade_date,
    CASE WHEN booked.clock >= '0001' THEN try_cast(booked.clock AS TIMESTAMP) - to_minutes(coalesce(
        try_cast(booked.sign || booked.hours AS INT) * 60
        + try_cast(booked.sign || booked.minutes AS INT), 0
    )) END AS booked_at_utc,
    _source_file, _source_row_number, _load_run_id, _loaded_at
FROM with_time_parts
