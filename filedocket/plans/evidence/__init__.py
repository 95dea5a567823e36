"""Jobs that explain why each file was or was not selected."""
