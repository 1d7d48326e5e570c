-- Keys left after deleting those of subjects with an erasure request that was not rejected.
SELECT * FROM key_store
WHERE ID NOT IN (
  SELECT ID FROM subject_requests
  WHERE request_type = 'erasure' AND status <> 'rejected' AND ID IS NOT NULL)
