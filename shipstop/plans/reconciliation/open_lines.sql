SELECT * FROM due_lines
