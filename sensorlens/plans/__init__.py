"""Jobs: functions of (spark, folder) that load the stored tables and run one operator."""
