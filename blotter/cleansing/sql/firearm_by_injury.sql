SELECT release_id, year, total['fatal injury4'] AS fatal, total['serious injury5'] AS serious,
       total['slight injury'] AS lesser, total['no injury'] AS no_injury
FROM firearm_figures
WHERE sheet = 'firearm_injury'
