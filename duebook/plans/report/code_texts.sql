SELECT code_set, code, description AS text FROM code_definitions WHERE lang_code = 'TR'
