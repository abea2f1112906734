WITH newest AS (
    SELECT reservation_id, services FROM (
        SELECT *, row_number() OVER (PARTITION BY reservation_id ORDER BY fetched_at DESC) AS poll_rank FROM extra_services)
    WHERE poll_rank = 1
), booked AS (
    SELECT reservation_id, s.service AS service, unnest(s.dates) AS d
    FROM (SELECT reservation_id, unnest(services) AS s FROM newest)
)
SELECT reservation_id AS owner_id, d.serviceDate AS date, min(service.name) AS name, min(service.code) AS account,
    sum(d.amount.netAmount) AS net, sum(d.amount.grossAmount) AS gross, 'services' AS source
FROM booked GROUP BY reservation_id, d.serviceDate, lower(coalesce(service.code, service.name))
