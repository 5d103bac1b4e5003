-- Each raw row's batch and outcome.
SELECT raw_id, batch_no, event_id, coalesce(reject_reason, 'staged') AS outcome FROM batch_verdicts
