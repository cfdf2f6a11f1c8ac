-- The first batch of 25 list positions.
SELECT pos, query_title FROM title_requests WHERE pos >= 0 AND pos < 25
