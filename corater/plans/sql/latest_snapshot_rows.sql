-- The repaired matrix.
{latest_stored_rows}
