-- A pattern for one raw CSV field.
(?:"(?:[^"]|"")*"?)?[^,\r\n]*
