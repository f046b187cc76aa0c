-- Each key's latest complete delivery within the run's window.
SELECT * FROM ${shared/checked_rows}
WHERE date BETWEEN DATE '2020-01-01' AND DATE '2023-01-02'
QUALIFY row_number() OVER (PARTITION BY date, ticker ORDER BY feed_id DESC) = 1
