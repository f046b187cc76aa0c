"""Return, risk, portfolio and macroeconomic analytics computed from stored bars.

A store has one bar per ticker and day, so each ticker's history is bounded by the calendar. Data
volume scales with the number of tickers, while per-ticker windows and arrays do not. Trades,
releases and corporate actions are unbounded, so they are aggregated to one row per key and day
before any window function is applied.
"""
