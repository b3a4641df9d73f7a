WITH $compared, $changes
SELECT level, region, category, count(*) AS members, count(pct) AS members_with_change,
    count(*) FILTER (pct < 0) AS members_down, count(*) FILTER (pct < -20) AS members_breaching,
    min(pct) AS min_pct_change, max(pct) AS max_pct_change
FROM members SEMI JOIN worst USING (region, category)
GROUP BY ALL
