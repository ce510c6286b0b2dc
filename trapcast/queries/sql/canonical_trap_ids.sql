SELECT trap, if(stem = 'T234', 'T235', stem) AS canonical_trap, request_count,
    canonical_trap IN (SELECT trap FROM trap_results) AS known
FROM (
    SELECT trap, if(right(trap, 1) IN ('A', 'B', 'C'), left(trap, -1), trap) AS stem,
        count(*) AS request_count
    FROM trap_requests
    GROUP BY trap
)
