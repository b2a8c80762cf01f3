"""Generic DataFrame operators with no logic specific to companies, pages or the register."""
