"""Whole jobs and table-level reports. Each public function takes a session and a tables folder
(or DataFrames) and returns a DataFrame; nothing is collected to the driver."""
