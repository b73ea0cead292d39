-- Archived files whose path ends in '.txt', content unchanged.
SELECT path AS filename, content FROM mail_files WHERE suffix(path, '.txt')
