WITH latest AS (
    SELECT * EXCLUDE (version_rank) FROM (
        SELECT r.*, row_number() OVER (PARTITION BY id ORDER BY CAST(modified AS TIMESTAMPTZ) DESC) AS version_rank
        FROM reservations r)
    WHERE version_rank = 1
)
SELECT id,
    coalesce(primaryGuest.nationalityCountryCode, 'XX') || '_XXX_XXX' AS nationality_key,
    coalesce(primaryGuest.nationalityCountryCode, 'XX') || '_' || coalesce(primaryGuest.address.postalCode, 'XXX')
        || '_' || coalesce(primaryGuest.address.city, 'XXX') AS residence_key
FROM latest
