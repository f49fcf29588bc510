SELECT * FROM interaction_rows WHERE copy_rank = 1
