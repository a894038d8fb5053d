SELECT * FROM $checked_responses
