"""Writers: report texts, the roster table, the frame table and quarantine."""
