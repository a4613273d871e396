-- Time-ordered history of every card's credit used and every savings balance.
WITH /*measure_history*/
SELECT * FROM measure_history
