-- The facts from which cycles are built.
SELECT * FROM event_facts
