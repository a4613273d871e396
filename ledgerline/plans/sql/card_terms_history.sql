-- Versions of each card's status and monthly limit.
WITH /*current_state*/,
/*card_terms*/
SELECT * FROM card_terms
