-- Top-2 per user against the stored matrix.
{stored_matrix_scores}
