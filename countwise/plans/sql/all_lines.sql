-- Every line of text_lines.
SELECT line FROM text_lines
