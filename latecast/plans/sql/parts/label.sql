['No Delay', 'Short (1-2h)', 'Medium (3-5h)', 'Long (6+h)'][@ + 1]
