-- Every stored rating with its validity, instant and UTC day.
SELECT *, CAST(rated_at AS DATE) AS rating_date
FROM (
    SELECT * REPLACE (ingested_at AT TIME ZONE 'UTC' AS ingested_at),
           coalesce(rating BETWEEN 0.5 AND 5.0, false) AS is_valid,
           CASE WHEN rating_ts BETWEEN -62135596800 AND 253402300799
                THEN make_timestamp(rating_ts * 1000000) END AS rated_at
    FROM ratings
)
