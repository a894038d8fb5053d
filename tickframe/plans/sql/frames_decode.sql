SELECT * FROM $updates
