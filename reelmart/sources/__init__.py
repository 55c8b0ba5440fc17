"""Access to input data and the persisted staging and mart tables."""
