"""End-to-end jobs. Each job takes a session and the folder holding the input
tables and returns a DataFrame; nothing is collected to the driver except
model-sized values such as fill values and dictionaries."""
