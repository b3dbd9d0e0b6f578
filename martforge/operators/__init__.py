"""Data operators: feed validation and de-duplication, registration cleaning and history,
load-audit state, approximate summaries and behaviour models."""
