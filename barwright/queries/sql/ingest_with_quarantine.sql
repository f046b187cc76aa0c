SELECT date, ticker, feed_id,
       CASE WHEN NOT valid THEN 'quarantined' WHEN is_stored THEN 'already_stored' ELSE 'inserted' END AS outcome,
       failed_rule
FROM ${shared/offered_bars}
