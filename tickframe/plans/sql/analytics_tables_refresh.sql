SELECT *, TIMESTAMPTZ '2025-07-02 02:00:00+00' AS calculated_at FROM $headlines
