-- Typed ratings table of every visible raw file.
{ingested_lines}
