nullif(list_filter(words[2:], lambda word: starts_with(word, @ || '='))[1][length(@) + 2:], '')
