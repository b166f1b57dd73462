"""Restaurant and reservation documents: import, search, rankings, review pages and updates."""
