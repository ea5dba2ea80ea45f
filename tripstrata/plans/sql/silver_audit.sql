SELECT * EXCLUDE (given) FROM audited
