"""Job orchestration: the five reports, their manifest and the job registry."""
