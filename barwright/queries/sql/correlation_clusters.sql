WITH RECURSIVE links AS MATERIALIZED (
  SELECT unnest([ticker_a, ticker_b]) AS near, unnest([ticker_b, ticker_a]) AS far
  FROM ${peer_correlations} WHERE correlation >= 0.9
),
reach(ticker, member) AS (
  SELECT ticker, ticker FROM securities UNION SELECT ticker, far FROM reach JOIN links ON near = member
)
SELECT ticker, min(member) AS cluster_ticker, count(*) AS cluster_size FROM reach GROUP BY ALL
