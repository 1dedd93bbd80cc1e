-- uses: entry_history
SELECT entry_id, best_final_3f FROM entry_history
