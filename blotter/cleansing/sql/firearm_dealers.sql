SELECT * EXCLUDE (sheet, figure, whole), whole['Dealers removed from register'] AS dealers_removed,
       whole['Dealers registered as at 31 March'] AS dealers
FROM licensing_rows
WHERE sheet = 'dealers'
