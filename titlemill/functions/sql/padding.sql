-- A pattern for the white space at either end of a text.
'^[${white_space}]+|[${white_space}]+$'
