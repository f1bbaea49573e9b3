"""The sample lake: the tracker and gripper time series, laid out by session or by capture day."""
