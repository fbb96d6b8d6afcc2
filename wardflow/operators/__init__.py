"""Set-oriented operators: reports, audits, bulk changes, reactive rules and folds."""
