-- Each non-NULL customer ID once.
SELECT DISTINCT ID FROM person_records WHERE ID IS NOT NULL
