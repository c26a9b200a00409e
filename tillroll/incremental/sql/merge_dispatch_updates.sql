SELECT * FROM current_dispatches
