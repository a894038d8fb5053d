SELECT * EXCLUDE (r) FROM $memberships
