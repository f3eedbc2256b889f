-- Current non-zero preferences.
{current_prefs}
