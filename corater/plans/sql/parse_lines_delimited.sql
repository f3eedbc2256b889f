-- Typed rows of the top-level '::' rating files.
{delimited_lines}
