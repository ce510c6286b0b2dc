-- uses: score_requests
SELECT request_id, probability > 0.5 AS above_cut, probability < 0.5 AS below_cut,
    if(above_cut, 'True', 'False') AS decision
FROM score_requests
