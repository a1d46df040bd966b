SELECT path, replace(replace(content, '"', ''), '''', '') AS content FROM text_files
