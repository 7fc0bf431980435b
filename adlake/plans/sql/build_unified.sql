-- reads: unified
SELECT * EXCLUDE (loaded_at) FROM unified
