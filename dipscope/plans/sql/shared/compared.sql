-- Each sale's revenue and units under the week that it counts for.
compared AS (
    SELECT *,
        if(week = 'Week_1', revenue, 0) AS r1, if(week = 'Week_2', revenue, 0) AS r2,
        if(week = 'Week_1', units_sold, 0) AS n1, if(week = 'Week_2', units_sold, 0) AS n2
    FROM sales_transactions
)
