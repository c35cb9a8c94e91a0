SELECT * FROM $timed_measurements WHERE hour BETWEEN 0 AND 48
