SELECT * FROM $faults
