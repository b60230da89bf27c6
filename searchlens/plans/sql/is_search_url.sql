SELECT DISTINCT phrase, pp AS pagePath, is_results AS matched FROM marks WHERE phrase IS NOT NULL AND pp IS NOT NULL
